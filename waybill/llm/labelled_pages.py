"""Pages from which the main-text model learns, made up for this purpose.

``data-main="1"`` marks an element as part of the main text and
``data-main="0"`` as not; both hold for everything inside until the next mark.
The pages show common layouts rather than real sites.
"""

_LONG = ("The river had risen during the night, and by morning the lower road was closed to everyone but the farmers "
         "who knew where the ground stayed firm.")
_SHORT = "Nobody minded."

PAGES = (
    f"""<html><body><header><a href="/">Daily Post</a><nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a>
    </li></ul></nav></header><main><article data-main="1"><h1>High water</h1><p>{_LONG}</p><p>{_SHORT}</p><figure>
    <img src="x.png"><figcaption>The bridge at noon</figcaption></figure><p>{_LONG}</p></article><aside><h2>Most read</h2>
    <ul><li><a href="/1">A quiet year</a></li></ul></aside></main><footer><p>Copyright, all rights reserved</p></footer>
    </body></html>""",
    f"""<html><body><div id="header"><h1>Village News</h1></div><div id="menu"><ul><li><a href="/">Home</a></li></ul></div>
    <div class="content" data-main="1"><h1>Market day</h1><p>{_LONG}</p><ul><li>{_SHORT}</li><li>Bread and salt</li></ul>
    <p>{_SHORT}</p></div><div class="sidebar"><h3>Archive</h3><p>{_SHORT}</p></div><div id="footer"><p>{_LONG}</p></div>
    </body></html>""",
    f"""<html><body><div class="wrapper"><div class="post" data-main="1"><h2 class="post-title">On bees</h2><div
    class="entry-content"><p>{_LONG}</p><blockquote><p>{_SHORT}</p></blockquote><p>{_LONG}</p></div></div><div
    class="comments"><h3>2 comments</h3><div class="comment"><p>{_LONG}</p></div><div class="comment"><p>{_SHORT}</p></div>
    </div><div class="widget"><ul><li><a href="/t">bees</a></li></ul></div></div></body></html>""",
    f"""<html><body><nav><ul><li><a href="/x">Start</a></li></ul></nav><div class="ad"><p>{_LONG}</p></div><article
    data-main="1"><h1>{_SHORT}</h1><p>{_SHORT}</p></article><footer>{_LONG}</footer></body></html>""",
    f"""<html><body><div class="cookie-notice"><p>We use cookies to remember you. {_LONG}</p></div><div
    class="article-body" data-main="1"><h1>Ferry stops</h1><p>{_LONG}</p><div class="advert" data-main="0"><p>{_SHORT}</p>
    </div><p>{_LONG} <span class="sponsored" data-main="0">{_SHORT}</span></p></div><div class="related"><ul><li><a href="/2">Ferry runs again</a></li></ul></div><form
    class="newsletter"><p>Write your address here to hear from us every week</p></form></body></html>""",
    f"""<html><body><aside class="toc"><ol><li><a href="#a">Setup</a></li></ol></aside><main data-main="1"><section>
    <h2>Setup</h2><p>{_LONG}</p><pre>make all</pre></section><section><h2>Use</h2><table><tr><td>key</td><td>{_SHORT}</td>
    </tr></table></section></main><footer><ul><li><a href="/imprint">Imprint</a></li></ul></footer></body></html>""",
    f"""<html><body><header role="banner"><p>{_LONG}</p></header><article data-main="1"><header><h1>A new roof</h1>
    </header><p>{_LONG}</p><aside data-main="0"><p>{_LONG}</p></aside><p>{_SHORT}</p><footer data-main="0"><p>Filed under
    houses <a class="social" href="/h">Tell others</a></p></footer><section id="comments" data-main="0"><article class="comment"><p>{_LONG}</p></article><article
    class="comment"><p>{_SHORT}</p></article></section></article></body></html>""",
    f"""<html><body><div role="dialog" class="modal"><p>{_LONG}</p></div><div role="navigation"><a href="/">Up</a></div>
    <div id="main"><div class="breadcrumb"><a href="/">Home</a></div><div class="story" data-main="1"><p>{_LONG}</p>
    <p>{_SHORT} <a class="share-link" data-main="0" href="/s">Send</a></p><div class="notice" data-main="0">{_LONG}</div>
    <p>{_LONG}<span class="ad" data-main="0">{_LONG}</span></p></div><div class="share"><ul><li><a
    href="/s">Send</a></li></ul></div><div class="promo"><p>{_LONG}</p></div></div></body></html>""",
    f"""<html><body><div><h1 data-main="1">Plain page</h1><p data-main="1">{_LONG}</p><p data-main="1">{_LONG}</p></div>
    <div><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul></div></body></html>""",
    f"""<html><body><div class="alert"><p>{_SHORT}</p></div><article data-main="1"><h1>Snow</h1><p>{_LONG}</p><div
    class="ad" data-main="0">{_SHORT}</div><form data-main="0"><p>{_LONG}</p></form><p>{_SHORT}</p><nav data-main="0"><ul>
    <li><a href="/n">Next</a></li></ul></nav></article><section class="comment-list"><h2>Replies</h2><ul><li><p>{_LONG}</p>
    </li></ul></section><div class="sponsored"><p>{_LONG}</p></div></body></html>""",
)
